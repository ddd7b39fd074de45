"""Read landed input data and write tables atomically."""
