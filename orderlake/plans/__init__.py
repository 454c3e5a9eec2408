"""Plans: the order layers, stored pipelines, reports and analytics built from operators."""
