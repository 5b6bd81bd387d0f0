"""Models trained on the request logs, each with an evaluation metric."""
