"""Table storage, catalog registration and the shared scratch directory."""
