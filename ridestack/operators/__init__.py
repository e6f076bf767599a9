"""DataFrame-to-DataFrame steps of the pipeline.

* ``refine``    - Bronze stamping, the quality gate and the Silver conformation.
* ``summaries`` - the three Gold summaries and the reports read from them.
* ``audits``    - counts, profiles and data-quality findings.
* ``layout``    - clustered rewrites and file-layout metrics.
"""
