"""DataFrame-to-DataFrame operators of the venue's analytics."""
