SELECT count(*) AS n FROM interface_summaries
