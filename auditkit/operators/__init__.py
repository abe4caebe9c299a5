"""General operators: scope resolution, ranking, rules, gates, quotas, nested lists, lookups."""
