SELECT edb, total_saidi, row_order FROM companies
