"""DataFrame-to-DataFrame operators of the datamart."""
