"""Command-line interface: one subcommand per job, plus ``report`` for read-only queries."""
