"""Source table readers, schema validation and output writers."""
