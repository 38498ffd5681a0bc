SELECT id, points AS reputation, display_name FROM reputable
