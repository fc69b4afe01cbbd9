"""Table schemas, readers and loaders."""
