"""Read-only analyses of the responses, the topic, the poll archive and the keyed table."""
