"""DataFrame-to-DataFrame operators over trips, revisions and the station network."""
