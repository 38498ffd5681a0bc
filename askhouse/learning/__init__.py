"""ML models for questions, tags and users. Training and scoring both run on the cluster."""
