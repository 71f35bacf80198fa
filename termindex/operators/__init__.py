"""DataFrame-to-DataFrame operators: corpus loading, words, index, rendering, cells."""
