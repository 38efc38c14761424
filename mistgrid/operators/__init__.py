"""Table operators: per-point work, distances, neighbours, graphs, clustering, audits."""
