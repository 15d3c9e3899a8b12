"""Column expressions. They use built-in functions only and work in batches and streams alike."""
