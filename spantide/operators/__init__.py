"""DataFrame-to-DataFrame operators: versions, roll-ups, statistics, search,
trees, access rules and analytics."""
