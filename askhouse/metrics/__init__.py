"""Gold metrics, implemented as pure functions of silver tables."""
