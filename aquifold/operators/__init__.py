"""DataFrame-to-DataFrame transformations. They never modify their input or write output."""
