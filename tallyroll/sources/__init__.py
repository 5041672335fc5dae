"""Table loaders, declared schemas and file sinks."""
