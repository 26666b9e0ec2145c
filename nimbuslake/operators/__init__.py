"""DataFrame-to-DataFrame operators over observations, polls and silver tables."""
