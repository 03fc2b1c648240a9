"""The models: staging, race-driver rollups, star schema, marts, rules and load plans."""
