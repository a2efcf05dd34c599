"""CLI subcommand handlers. Each handler returns an exit status."""
