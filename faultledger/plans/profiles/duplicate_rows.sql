SELECT * EXCLUDE (copies), copies - 1 AS surplus_copies FROM counted WHERE copies > 1
