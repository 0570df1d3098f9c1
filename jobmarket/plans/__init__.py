"""Named queries and jobs over a warehouse folder, each a function of (spark, root)."""
