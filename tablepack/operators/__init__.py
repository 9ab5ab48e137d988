"""DataFrame operators: layout planning, audit analytics, outbox checks."""
