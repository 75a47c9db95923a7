"""DataFrame-to-DataFrame operators and the end-to-end queries built from them."""
