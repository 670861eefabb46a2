"""Business metrics, defined once and queried by name, by synonym or in plain English."""
