"""DataFrame-to-DataFrame transformations. They take their inputs as arguments and reference no paths."""
