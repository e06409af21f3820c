"""DataFrame transformations of the retail job and the configuration audit."""
