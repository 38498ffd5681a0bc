"""Reports on threads, tags, users and post history, as pure functions of silver tables."""
