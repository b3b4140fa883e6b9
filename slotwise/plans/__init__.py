"""Query plans: composed queries, saved jobs, the settlement run and incremental merges."""
