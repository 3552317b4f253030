"""Classifiers, pretrained scorers, sentence encoders, language-model
labelling and vector compression."""
