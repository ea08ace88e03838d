"""Table loaders and text input and output."""
