"""Jobs to build, refresh, incrementally load, validate and repair the star schema."""
