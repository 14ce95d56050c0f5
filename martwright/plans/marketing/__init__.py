"""Marketing: finance's published revenue, broken down by segment, channel and cohort."""
