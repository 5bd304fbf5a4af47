"""Domain entities: parse, deduplicate and validate raw league, team, squad and fetch records."""
