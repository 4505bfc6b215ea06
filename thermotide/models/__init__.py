"""Models trained on the reading log. All training is deterministic."""
