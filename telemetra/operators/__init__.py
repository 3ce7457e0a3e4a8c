"""DataFrame -> DataFrame transforms.  Each works on a batch read or a streaming micro-batch alike."""
