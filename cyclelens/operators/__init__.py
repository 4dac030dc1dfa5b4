"""DataFrame-to-DataFrame operators of the business-cycle warehouse."""
