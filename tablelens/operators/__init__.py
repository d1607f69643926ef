"""DataFrame operators: rows, derivations, aggregates, quantiles, outliers, quality, charts."""
