"""DataFrame -> DataFrame operators.  Each works on batch and streaming input
unless its docstring says otherwise."""
