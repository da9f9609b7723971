"""The retail model: staging, star, KPIs, reports, audits, generation and jobs."""
