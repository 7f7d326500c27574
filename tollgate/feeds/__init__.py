"""The feed specification and bundled feed configurations."""
