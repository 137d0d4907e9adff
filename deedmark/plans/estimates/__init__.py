"""Price estimate request processing. Requests delivered more than once are deduplicated."""
