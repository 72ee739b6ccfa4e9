"""Silver cleaning, gold star schema, table maintenance, checks, profiles and the keyed warehouse."""
