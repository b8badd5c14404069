"""Record linkage: match records for the same person and group contracts into families."""
