"""DataFrame operators that transform raw fields into encoded features."""
