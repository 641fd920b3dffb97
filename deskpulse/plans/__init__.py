"""Plans that wire operators together: the model graph, metrics, per-account
queries, documented analyses and the full build."""
