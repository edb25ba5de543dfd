"""DataFrame operators: pricing, tiers, lookups, grid cleaning, checks, replays and reshaping."""
