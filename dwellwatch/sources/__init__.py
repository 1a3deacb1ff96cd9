"""Data sources and sinks: inputs, mutable tables, published models and exports."""
