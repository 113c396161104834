WITH /*fr_de_posts*/, /*bernoulli_model*/
SELECT lang, label, term, log_p, log_not_p, log_prior FROM model
