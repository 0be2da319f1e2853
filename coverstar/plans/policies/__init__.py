"""Policy pipelines: dimensions, premiums, claims and links between policies."""
