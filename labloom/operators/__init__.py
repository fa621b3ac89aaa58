"""DataFrame transformations parameterised by column names, keys and seeds."""
