"""The retail model: refine rules, warehouse loads and reports, as DataFrame functions."""
