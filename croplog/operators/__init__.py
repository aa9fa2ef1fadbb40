"""DataFrame-to-DataFrame operators: reports, lookups, integrity rules and change commands."""
