"""Command-line interface. Each command exposes a library function and its parameters."""
