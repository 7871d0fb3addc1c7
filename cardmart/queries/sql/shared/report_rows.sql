-- The raw feed as the reports and KPIs read it.
-- uses: lenient_cleaning, normalize_flags
SELECT lenient_cleaning.*, report_flag, kpi_flag FROM lenient_cleaning JOIN normalize_flags USING (id_registro)
