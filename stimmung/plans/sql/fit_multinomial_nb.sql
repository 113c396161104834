WITH /*fr_de_posts*/, /*multinomial_model*/
SELECT lang, label, term, log_prob, log_prior FROM model
