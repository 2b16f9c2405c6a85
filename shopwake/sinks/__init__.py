"""Output sinks. None of them overwrites or deletes a file."""
