"""DataFrame-to-DataFrame building blocks: sampling, k-means, consensus and diagnostics."""
