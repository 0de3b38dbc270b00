"""Click-through rate models: regression forests, validation, and a click probability model."""
