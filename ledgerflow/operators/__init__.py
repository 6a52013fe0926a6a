"""DataFrame -> DataFrame building blocks; each works on batch and streaming frames alike
unless its docstring says otherwise."""
