"""Read-only reports on sources, reply logs and saved outputs. Reports never call a model."""
