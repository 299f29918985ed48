"""Job entry points that read from input locations, apply operators and write the results."""
