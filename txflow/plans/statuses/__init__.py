"""Status events published to a topic."""
