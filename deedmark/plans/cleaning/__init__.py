"""Jobs that clean the interim table into the processed table: the year's apartment sales, flagged and audited."""
